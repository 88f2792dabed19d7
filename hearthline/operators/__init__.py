"""Distributed operators that handle data skew, where one key holds a large share of the rows.

Placeholder case numbers make hot keys the norm in these extracts, so a window or plain join keyed by
client would concentrate much of the work in a single task.
"""
