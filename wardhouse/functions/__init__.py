"""Column expressions that read the feeds' text: times, numbers and names.

They are all built-ins, never raise on bad text, and ignore the session's time zone and ANSI mode.
"""
