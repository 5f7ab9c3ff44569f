WITH scored AS (
    SELECT run.instance, product.verdict, counters.ipc,
           CASE WHEN log.avg_compress > 0 THEN log.avg_compress::DOUBLE END AS compress,
           CASE WHEN product.verdict = 'PASS' THEN product.gflops END AS gflops
    FROM run_info_table run
    LEFT JOIN sevenzip_summary log ON log.object_key = run.object_key[:-5] || '7zip.txt'
    LEFT JOIN dgemm_results product ON product.object_key = run.object_key[:-5] || 'dgemm.txt'
    LEFT JOIN perf_analysis counters ON counters.object_key = run.object_key[:-5] || 'perf.txt'
    WHERE run.instance IS NOT NULL AND run.ended_at IS NOT NULL AND NOT run.grouped
)
SELECT instance, count(*) AS runs, count(*) FILTER (verdict = 'FAIL') AS failed_validations,
       count(compress) AS compress_runs, median(compress) AS median_compress,
       count(gflops) AS gflops_runs, median(gflops) AS median_gflops,
       count(ipc) AS ipc_runs, median(ipc) AS median_ipc
FROM scored
GROUP BY instance
