SELECT max(abs_change) AS max_change FROM income_share_changes
