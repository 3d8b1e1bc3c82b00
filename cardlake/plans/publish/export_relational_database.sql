SELECT * FROM exportable
