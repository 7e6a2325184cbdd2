SELECT * FROM racing_links
