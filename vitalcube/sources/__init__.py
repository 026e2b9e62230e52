"""Sources and sinks: table reads, CSV uploads, the stored star and model stores."""
