-- The date or timestamp `t` in UTC, cut to milliseconds.
strftime(make_timestamp(epoch_us(t)), '%Y-%m-%dT%H:%M:%S.%gZ')
