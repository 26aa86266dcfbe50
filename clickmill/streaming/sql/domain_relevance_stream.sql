-- Once all files have arrived, the ranking is that of the batch job.
FROM {{domain_relevance}}
