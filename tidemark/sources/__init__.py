"""Readers: stored tables, topic records (file or Kafka), landed replies, the lake."""
