from revlake.cli import main

raise SystemExit(main())
