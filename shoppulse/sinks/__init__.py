"""Writers: text archive, keyed upsert tables, topic folders."""
