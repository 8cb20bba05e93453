-- The category rules of variant A: allowed codes (NULL: any) and the least price, which `above` leaves out itself.
SELECT * FROM (VALUES
  (1, '009', ['24', '25', '33', '45', '88'], NULL, NULL, 100, FALSE),
  (2, '009', ['44', '45', '88'], ['25'], ['005', '010', '015', '020', '025', '030', '035', '040'], 150, FALSE),
  (3, '009', ['49', '45', '88'], ['02', '15', '18', '20', '25', '28', '30', '40'], NULL, 90, FALSE),
  (4, '009', ['51', '45', '88'], ['80', '85', '90', '91', '94'], NULL, 100, FALSE),
  (5, '009', ['52', '45', '88'], ['05'], NULL, 100, FALSE),
  (6, '020', ['01', '08', '32', '34', '40'], NULL, NULL, 19, FALSE),
  (7, '020', ['42'], ['05', '25', '30'], NULL, 19, FALSE),
  (8, '022', ['09', '15', '20', '21', '22', '25', '28', '41'], NULL, NULL, 30, FALSE),
  (9, '022', ['35'], ['15'], NULL, 30, FALSE),
  (10, '025', ['14', '19'], NULL, NULL, NULL, FALSE),
  (11, '026', ['01', '02', '04'], NULL, NULL, 30, FALSE),
  (12, '026', ['03'], ['15'], NULL, 30, FALSE),
  (13, '028', ['36'], ['20', '36'], NULL, 100, FALSE),
  (14, '046', ['01', '02', '04', '05', '51'], NULL, NULL, 60, FALSE),
  (15, '052', ['13', '76', '80'], NULL, NULL, 100, FALSE),
  (16, '057', ['01', '04', '06'], NULL, NULL, 100, FALSE),
  (17, '057', ['09'], ['20'], NULL, 40, FALSE),
  (18, '057', ['17'], ['05', '10', '15'], NULL, 40, FALSE),
  (19, '057', ['32'], ['25', '30'], NULL, 40, FALSE),
  (20, '071', ['22', '23', '24', '25', '44', '45', '46', '47', '48', '81', '92'], NULL, NULL, 100, FALSE),
  (21, '071', ['28'], NULL, NULL, 40, FALSE),
  (22, '082', ['20', '30', '35', '40'], NULL, NULL, 100, FALSE),
  (23, '006', ['06', '07', '08', '10', '41', '42', '43', '64', '75'], NULL, NULL, 100, FALSE),
  (24, '025', NULL, NULL, NULL, NULL, FALSE),
  (25, '042', ['03', '15'], NULL, NULL, 50, TRUE)
) AS rules(rule_nbr, division, lines, sublines, classes, least, above)
