-- uses: report_channels, current_batches
SELECT c.*, behind_start_datetime, behind_norm_name FROM report_channels c JOIN current_batches USING (pk)
