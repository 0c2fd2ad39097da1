-- The instant of a stamp that is UTC unless it has an offset.
@stamp_clock($1) - coalesce(@stamp_offset($1), INTERVAL 0 MINUTE)
