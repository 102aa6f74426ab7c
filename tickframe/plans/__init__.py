"""Jobs of ``(spark, folder)``: batch jobs, streaming jobs and forecasting jobs."""
