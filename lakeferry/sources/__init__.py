"""Raw input readers, and the output tables and directories that jobs write to."""
