SELECT LogID, max(PipelineName) AS PipelineName,
       min(EventUTC) FILTER (WHERE RunStatus = 'Started') AS RunStartedUTC,
       arg_max(RunStatus, (EventUTC, CASE WHEN RunStatus = 'Failed' THEN 1 ELSE 0 END, coalesce(Notes, '')))
           FILTER (WHERE RunStatus IN ('Completed', 'Failed')) AS EndStatus,
       max(EventUTC) FILTER (WHERE RunStatus IN ('Completed', 'Failed')) AS RunEndedUTC,
       arg_max(Notes, (EventUTC, CASE WHEN RunStatus = 'Failed' THEN 1 ELSE 0 END, coalesce(Notes, '')))
           FILTER (WHERE RunStatus IN ('Completed', 'Failed')) AS Notes
FROM (SELECT DISTINCT * FROM run_events) GROUP BY LogID
