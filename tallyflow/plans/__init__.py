"""Ready-made jobs over the message topic, reading files and text lines.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; nothing is collected.  Jobs that write (quarantine tables, JDBC,
search indexes, topics) take their destinations as arguments.
"""
