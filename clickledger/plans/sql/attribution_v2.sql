SELECT * EXCLUDE (day, device) FROM ${attributed_touches} WHERE first_successful_payment_transferred > TIMESTAMP '2018-03-21'
