"""Structured Streaming jobs over delivered claim files.

All jobs read a folder of delivered files with the schema declared up front,
record progress in a checkpoint folder, and process what is available, then
stop (``trigger(availableNow=True)``). Rerunning with the same checkpoint
picks up only new files; a file already taken is never read again.
"""
