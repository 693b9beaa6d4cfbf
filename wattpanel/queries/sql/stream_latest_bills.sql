SELECT * FROM current_bills
