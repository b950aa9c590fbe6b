SELECT LogID, PipelineName, coalesce(EndStatus, 'Started') AS RunStatus, RunStartedUTC, RunEndedUTC, Notes
FROM run_folds ORDER BY LogID DESC
