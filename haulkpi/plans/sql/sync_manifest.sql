SELECT entity, rows_landed FROM {{incremental_sync}}
