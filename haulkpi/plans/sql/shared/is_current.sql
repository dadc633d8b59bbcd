$1 IS NOT NULL AND 1 = row_number() OVER (
  PARTITION BY $1 ORDER BY updated_at DESC NULLS LAST, pulled_at DESC, record_json DESC)
