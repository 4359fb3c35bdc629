SELECT * EXCLUDE (vendorid),
       tpep_pickup_datetime::DATE AS pickup_date,
       sha256(vendorid::VARCHAR) AS vendor_pseudo
FROM distinct_trips
