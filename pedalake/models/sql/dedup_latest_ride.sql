-- needs: judged_copies
SELECT * EXCLUDE (is_complete_trip, is_over24hour_trip, copy_no, reasons) FROM judged_copies WHERE copy_no = 1
