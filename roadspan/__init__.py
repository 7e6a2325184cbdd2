"""Average-speed enforcement and traffic analytics for a road section, on Apache Spark."""

from roadspan.settings import Rules, StreamSettings

__all__ = ["Rules", "StreamSettings"]
