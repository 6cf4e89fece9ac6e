"""What a task needs to turn its pixels into a picture: colours, lettering and PNG files."""
