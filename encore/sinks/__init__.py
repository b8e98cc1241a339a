"""Writers for result folders, the event table and the event archive."""
