-- The instant of a stamp that is local unless it has an offset.
list_transform([@stamp_clock($1)], lambda shown: coalesce(shown - @stamp_offset($1), @local(shown)))[1]
