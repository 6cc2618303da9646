"""What jobs need from their surroundings: a session, shared files, scratch space and threads."""
