"""Session behaviour analytics: rejections, usage patterns, risk and suspicious activity."""
