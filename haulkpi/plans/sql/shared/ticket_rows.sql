WITH texts AS (
  SELECT {{first_set '$.id', '$.ticketId'}} AS ticket_id,
         {{first_set '$.orderId', '$.order.id'}} AS order_id,
         {{first_set '$.customerId', '$.customer.id'}} AS customer_id,
         {{first_set '$.locationId', '$.yardId'}} AS location_id,
         {{first_set '$.laneId', '$.scaleLaneId'}} AS lane_id,
         {{first_set '$.productId', '$.product.id'}} AS product_id,
         {{first_set '$.productName', '$.product.name'}} AS product_name,
         {{first_set '$.unitOfMeasure', '$.uom'}} AS unit_of_measure,
         {{first_set '$.targetWeight', '$.targetNetWeight'}} AS target_weight,
         {{first_set '$.netWeight', '$.actualNetWeight'}} AS net_weight,
         {{first_set '$.checkInTimestamp', '$.inYard.checkInAt'}} AS check_in_ts,
         {{first_set '$.loadedTimestamp', '$.loadedAt'}} AS loaded_ts,
         {{first_set '$.ticketTimestamp', '$.issuedAt'}} AS ticket_ts,
         {{first_set '$.dispatchAssignedTimestamp', '$.dispatch.assignedAt'}}
           AS dispatch_assigned_ts,
         {{first_set '$.podTimestamp', '$.proofOfDelivery.deliveredAt'}} AS pod_ts,
         ifnull(j ->> 'status', 'UNKNOWN') AS status,
         {{first_set '$.truckId', '$.truck.id'}} AS truck_id,
         {{first_set '$.haulerId', '$.hauler.id'}} AS hauler_id,
         {{first_set '$.lastUpdatedAt', '$.updatedAt'}} AS updated_at,
         pulled_at, record_json
  FROM {{raw_records 'tickets'}}
), typed AS (
  SELECT * REPLACE (
           {{as_double target_weight}} AS target_weight,
           {{as_double net_weight}} AS net_weight,
           {{as_timestamp check_in_ts}} AS check_in_ts,
           {{as_timestamp loaded_ts}} AS loaded_ts,
           {{as_timestamp ticket_ts}} AS ticket_ts,
           {{as_timestamp dispatch_assigned_ts}} AS dispatch_assigned_ts,
           {{as_timestamp pod_ts}} AS pod_ts,
           {{as_timestamp updated_at}} AS updated_at)
  FROM texts
)
SELECT *, {{is_current ticket_id}} AS is_current FROM typed
