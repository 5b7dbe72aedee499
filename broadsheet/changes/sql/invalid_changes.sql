-- uses: valid_changes
SELECT * FROM holding_feed EXCEPT SELECT * FROM valid_changes
