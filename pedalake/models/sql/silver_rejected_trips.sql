-- needs: judged_copies
SELECT ride_id, schema_era, source_file, reasons FROM judged_copies WHERE copy_no = 1 AND len(reasons) > 0
