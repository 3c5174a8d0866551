-- needs: judged_copies
SELECT * EXCLUDE (copy_no, reasons) FROM judged_copies WHERE copy_no = 1 AND len(reasons) = 0
