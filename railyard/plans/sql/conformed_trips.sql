-- Raw trip rows conformed to the 28 shipment fields with wire sentinels; rows without a start date are left out.
SELECT
    CASE WHEN (GpsProvider IS NULL OR GpsProvider IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE GpsProvider END AS GpsProvider,
    CASE WHEN (BookingID IS NULL OR BookingID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE BookingID END AS BookingID,
    CASE WHEN (MarketType IS NULL OR MarketType IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE MarketType END AS MarketType,
    CASE WHEN (BookingID_Date IS NULL OR BookingID_Date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE BookingID_Date END AS BookingID_Date,
    CASE WHEN (vehicle_no IS NULL OR vehicle_no IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE vehicle_no END AS vehicle_no,
    CASE WHEN (Origin_Location IS NULL OR Origin_Location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE Origin_Location END AS Origin_Location,
    CASE WHEN (Destination_Location IS NULL OR Destination_Location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE Destination_Location END AS Destination_Location,
    CASE WHEN (Org_lat_lon IS NULL OR Org_lat_lon IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE Org_lat_lon END AS Org_lat_lon,
    CASE WHEN (Des_lat_lon IS NULL OR Des_lat_lon IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE Des_lat_lon END AS Des_lat_lon,
    CASE WHEN (Data_Ping_time IS NULL OR Data_Ping_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE Data_Ping_time END AS Data_Ping_time,
    CASE WHEN (Planned_ETA IS NULL OR Planned_ETA IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE Planned_ETA END AS Planned_ETA,
    CASE WHEN (Current_Location IS NULL OR Current_Location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE Current_Location END AS Current_Location,
    CASE WHEN (actual_eta IS NULL OR actual_eta IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE actual_eta END AS actual_eta,
    coalesce(CASE WHEN (Curr_lat IS NULL OR Curr_lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL WHEN regexp_full_match(trim(Curr_lat, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Curr_lat, ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(Curr_lat, ' ')), '[+-]?inf(inity)?') THEN CASE WHEN starts_with(trim(Curr_lat, ' '), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END, 0.0) AS Curr_lat,
    coalesce(CASE WHEN (Curr_lon IS NULL OR Curr_lon IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL WHEN regexp_full_match(trim(Curr_lon, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(Curr_lon, ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(Curr_lon, ' ')), '[+-]?inf(inity)?') THEN CASE WHEN starts_with(trim(Curr_lon, ' '), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END, 0.0) AS Curr_lon,
    CASE WHEN (ontime IS NULL OR ontime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE ontime END AS ontime,
    CASE WHEN (delay IS NULL OR delay IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE delay END AS delay,
    CASE WHEN (OriginLocation_Code IS NULL OR OriginLocation_Code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE OriginLocation_Code END AS OriginLocation_Code,
    CASE WHEN (DestinationLocation_Code IS NULL OR DestinationLocation_Code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE DestinationLocation_Code END AS DestinationLocation_Code,
    CASE WHEN (trip_start_date IS NULL OR trip_start_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE trip_start_date END AS trip_start_date,
    CASE WHEN (trip_end_date IS NULL OR trip_end_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE trip_end_date END AS trip_end_date,
    CASE WHEN (TRANSPORTATION_DISTANCE_IN_KM IS NULL OR TRANSPORTATION_DISTANCE_IN_KM IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL WHEN regexp_full_match(trim(TRANSPORTATION_DISTANCE_IN_KM, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TRANSPORTATION_DISTANCE_IN_KM, ' ') AS DOUBLE) WHEN regexp_full_match(lower(trim(TRANSPORTATION_DISTANCE_IN_KM, ' ')), '[+-]?inf(inity)?') THEN CASE WHEN starts_with(trim(TRANSPORTATION_DISTANCE_IN_KM, ' '), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END AS TRANSPORTATION_DISTANCE_IN_KM,
    CASE WHEN (vehicleType IS NULL OR vehicleType IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE vehicleType END AS vehicleType,
    CASE WHEN (Driver_Name IS NULL OR Driver_Name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE Driver_Name END AS Driver_Name,
    CASE WHEN (Driver_MobileNo IS NULL OR Driver_MobileNo IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE Driver_MobileNo END AS Driver_MobileNo,
    CASE WHEN (customerID IS NULL OR customerID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE customerID END AS customerID,
    CASE WHEN (supplierID IS NULL OR supplierID IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE supplierID END AS supplierID,
    CASE WHEN (Material_Shipped IS NULL OR Material_Shipped IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unknown' ELSE Material_Shipped END AS Material_Shipped
FROM trip_csv_rows
WHERE NOT (trip_start_date IS NULL OR trip_start_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
