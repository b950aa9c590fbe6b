SELECT PipelineName, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE coalesce(EndStatus, 'Started') = 'Failed') AS BIGINT) AS failed_runs,
       CAST(count(*) FILTER (WHERE EndStatus IS NULL) AS BIGINT) AS unfinished_runs,
       max(LogID) AS last_log_id, arg_max(coalesce(EndStatus, 'Started'), LogID) AS last_status,
       arg_max(RunStartedUTC, LogID) AS last_started
FROM run_folds GROUP BY PipelineName
