-- Raw trip rows refused for a missing trip_start_date.
SELECT BookingID, vehicle_no, supplierID, 'missing trip_start_date' AS reason
FROM trip_csv_rows
WHERE trip_start_date IS NULL OR trip_start_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
