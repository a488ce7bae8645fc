-- uses: batch_quality_report
SELECT * FROM batch_quality_report
