"""DataFrame -> DataFrame operators over ticks, bars, topic records and quotes."""
