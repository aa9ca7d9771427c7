"""DataFrame -> DataFrame transforms over company records and messages."""
