"""Topics: publishing, subscriptions, exactly-once sinks and stream state."""
