"""Streaming jobs that update output tables as reports or facts arrive.

Sensor networks routinely send corrections of any age, so no job sets a watermark and late data is never dropped.
"""
