-- A restart leaves no trace in the result.
FROM {{hourly_sales_stream}}
