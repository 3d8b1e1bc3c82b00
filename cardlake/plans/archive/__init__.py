"""Raw archive maintenance: catalog registration, storage management and snapshot gap detection."""
