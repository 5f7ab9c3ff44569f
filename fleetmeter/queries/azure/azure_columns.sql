-- For each export file and field, the place of the column that supplies it.
WITH candidates (field, names) AS (
    VALUES ('usage_date', ['date', 'usagedatetime', 'billingperiodstartdate', 'chargeperiodstart']),
           ('category', ['metercategory', 'x_servicecategory']),
           ('subcategory', ['metersubcategory']),
           ('service', ['consumedservice']),
           ('region', ['resourcelocation', 'region']),
           ('quantity', ['quantity', 'usagequantity', 'consumedquantity']),
           ('info', ['additionalinfo', 'x_skudetails']),
           ('meter', ['metername']),
           ('resource_id', ['resourceid', 'instanceid'])
)
SELECT file_path, field, first(place ORDER BY list_position(names, lower(name)), place) AS place
FROM csv_headers
JOIN candidates ON list_contains(names, lower(name))
WHERE starts_with(file_path, 'azure/')
GROUP BY ALL
