"""The standard reports.

These aggregate the fact tables as loaded: reloaded, revised and roll-up rows are all included
unless a report states otherwise. The other job packages provide views without double counting.
"""
