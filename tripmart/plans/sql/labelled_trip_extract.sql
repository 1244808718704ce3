SELECT
    pickup_date, dropoff_date, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
    -- The published meanings of the codes, in code order from 1.
    ['Creative Mobile Technologies', 'VeriFone Inc.'][vendor_id] AS vendor_name,
    ['Standard rate', 'JFK', 'Newark', 'Nassau/Westchester', 'Negotiated fare', 'Group ride']
        [ratecode_id] AS ratecode,
    ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip']
        [payment_type] AS payment_type_name,
    ['Street-hail', 'Dispatch'][trip_type] AS trip_type_name,
    total_amount, tip_amount, trip_duration_minutes
FROM named_facts
