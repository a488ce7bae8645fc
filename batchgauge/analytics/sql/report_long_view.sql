-- uses: report_channels
SELECT * FROM report_channels WHERE valid_count IS NOT NULL
