-- uses: opening_positions, valid_changes
SELECT * FROM valid_changes
UNION ALL BY NAME
SELECT *, '1' AS operate_type FROM opening_positions
