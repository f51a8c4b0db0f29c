-- Data lines of the listed Google accounts that aren't manager accounts.
SELECT * FROM ${data_lines}
WHERE account IN (SELECT name FROM ad_accounts WHERE engine = 'google' AND NOT contains(lower(name), 'mcc'))
