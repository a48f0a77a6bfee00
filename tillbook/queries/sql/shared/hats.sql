('Gentlemen''s hat shops', 'Ladies'' hat shops')
