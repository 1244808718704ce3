SELECT source_month, facts, date_pairs, revenue FROM file_totals
