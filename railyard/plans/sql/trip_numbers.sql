-- Distance and current coordinates of raw trip rows as numbers.
SELECT BookingID,
       CASE WHEN TRANSPORTATION_DISTANCE_IN_KM IS NULL OR TRANSPORTATION_DISTANCE_IN_KM IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_full_match(trim(TRANSPORTATION_DISTANCE_IN_KM, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(TRANSPORTATION_DISTANCE_IN_KM, ' ') AS DOUBLE)
            WHEN regexp_full_match(lower(trim(TRANSPORTATION_DISTANCE_IN_KM, ' ')), '[+-]?inf(inity)?')
                THEN CASE WHEN starts_with(trim(TRANSPORTATION_DISTANCE_IN_KM, ' '), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
       END AS distance_km,
       CASE WHEN Curr_lat IS NULL OR Curr_lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_full_match(trim(Curr_lat, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(Curr_lat, ' ') AS DOUBLE)
            WHEN regexp_full_match(lower(trim(Curr_lat, ' ')), '[+-]?inf(inity)?')
                THEN CASE WHEN starts_with(trim(Curr_lat, ' '), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
       END AS lat,
       CASE WHEN Curr_lon IS NULL OR Curr_lon IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_full_match(trim(Curr_lon, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(Curr_lon, ' ') AS DOUBLE)
            WHEN regexp_full_match(lower(trim(Curr_lon, ' ')), '[+-]?inf(inity)?')
                THEN CASE WHEN starts_with(trim(Curr_lon, ' '), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
       END AS lon
FROM trip_csv_rows
