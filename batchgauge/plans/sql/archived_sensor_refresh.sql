-- uses: incremental_refresh
SELECT * FROM incremental_refresh
