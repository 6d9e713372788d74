"""Named jobs: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder holding the landed message tables
(``process_event_messages``, ``sensor_a_messages``, ``sensor_b_messages``).
"""
