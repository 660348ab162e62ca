"""Line sources: text files as one row per line, with per-file header removal."""
