-- uses: report_refresh_job
SELECT * FROM report_refresh_job
