-- uses: position_wide, fill_quota_slots, fill_extension_slots
SELECT * EXCLUDE (unplaced)
FROM (SELECT client_id FROM position_wide)
JOIN fill_quota_slots USING (client_id)
JOIN fill_extension_slots USING (client_id)
