"""Tables kept current by Structured Streaming: landed exports, metric rows and rollups."""
