SELECT * FROM gcp_vcpu_stream WHERE year * 100 + month BETWEEN 202502 AND 202601
