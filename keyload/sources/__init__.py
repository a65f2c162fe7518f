"""Input sources: text files, and load requests that embed a file's full contents."""
