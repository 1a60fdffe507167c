SELECT id, record, note, created_at FROM activity ORDER BY created_at, id
