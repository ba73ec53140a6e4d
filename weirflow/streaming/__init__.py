"""Starting, monitoring and stopping streaming queries."""
