"""Jobs that compute approximate results from compact summaries where exact results would need a large shuffle."""
