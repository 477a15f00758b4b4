"""Jobs that transform recorded console scripts into commands, states and transcripts."""
