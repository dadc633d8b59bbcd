WITH texts AS (
  SELECT {{first_set '$.id', '$.eventId'}} AS dispatch_event_id,
         {{first_set '$.ticketId', '$.ticket.id'}} AS ticket_id,
         {{first_set '$.truckId', '$.truck.id'}} AS truck_id,
         {{first_set '$.haulerId', '$.hauler.id'}} AS hauler_id,
         ifnull(j ->> 'eventType', 'UNKNOWN') AS event_type,
         {{first_set '$.eventTimestamp', '$.createdAt'}} AS event_ts,
         {{first_set '$.latitude', '$.position.latitude'}} AS latitude,
         {{first_set '$.longitude', '$.position.longitude'}} AS longitude,
         {{first_set '$.lastUpdatedAt', '$.updatedAt'}} AS updated_at,
         pulled_at, record_json
  FROM {{raw_records 'dispatch_events'}}
), typed AS (
  SELECT * REPLACE (
           {{as_timestamp event_ts}} AS event_ts,
           {{as_double latitude}} AS latitude,
           {{as_double longitude}} AS longitude,
           {{as_timestamp updated_at}} AS updated_at)
  FROM texts
)
SELECT *, {{is_current dispatch_event_id}} AS is_current FROM typed
