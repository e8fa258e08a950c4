"""Tables updated incrementally by Structured Streaming as claim files arrive.

Claims can arrive more than a year late and must still be included, so no stream has a watermark.
Results do not depend on arrival order, batch boundaries or restarts.
"""
