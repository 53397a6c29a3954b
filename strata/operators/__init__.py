"""Table operators (create, refresh, append, replace, delete, upsert, shard) and
DataFrame transforms (dedup, flatten, defaults, previews, counts, unions, sketches)."""
